-- Hits whose status is one of the six default codes, as text.
SELECT * FROM hits WHERE status IN ('200', '302', '403', '404', '500', '501')
