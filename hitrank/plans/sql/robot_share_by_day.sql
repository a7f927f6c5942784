-- Daily hits by the visitor's latest label (robot wins a tie), or unlabelled.
WITH latest AS (
    SELECT visitor, arg_max(label, (labelled_at, label = 'robot')) AS label
    FROM host_labels GROUP BY visitor
)
SELECT h.visitor_time, count(*) AS hits,
       count(*) FILTER (WHERE l.label = 'robot') AS robot_hits,
       count(*) FILTER (WHERE l.label = 'human') AS human_hits,
       count(*) FILTER (WHERE l.label IS NULL) AS unlabelled_hits
FROM complete_hits h LEFT JOIN latest l USING (visitor)
GROUP BY h.visitor_time
