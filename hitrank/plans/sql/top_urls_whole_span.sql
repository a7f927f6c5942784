-- Top-10 URLs over the whole span, six allow-listed codes, ties kept.
SELECT * FROM (
    SELECT url, HITS, CAST(dense_rank() OVER (ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM (SELECT url, count(*) AS HITS FROM complete_hits
          WHERE status IN ('200', '302', '403', '404', '500', '501') GROUP BY url)
) WHERE RANK <= 10
