SELECT b.bin, s.lo + (b.bin - 1) * s.w AS bin_lower, s.lo + b.bin * s.w AS bin_upper,
       (SELECT count(*) FROM (SELECT user_id, count(*) AS n FROM mart_orders WHERE user_id IS NOT NULL GROUP BY user_id) u
        WHERE CASE WHEN s.w = 0 THEN b.bin = 1
                   WHEN b.bin = 6 THEN u.n >= s.lo + (b.bin - 1) * s.w
                   ELSE u.n >= s.lo + (b.bin - 1) * s.w AND u.n < s.lo + b.bin * s.w END) AS users
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 7)) b,
     (SELECT CAST(min(n) AS DOUBLE) AS lo, (max(n) - min(n)) / 6.0 AS w
      FROM (SELECT user_id, count(*) AS n FROM mart_orders WHERE user_id IS NOT NULL GROUP BY user_id)) s
