SELECT b.bin, s.lo + (b.bin - 1) * s.w AS bin_lower, s.lo + b.bin * s.w AS bin_upper,
       (SELECT count(*) FROM support_requests_t r
        WHERE r.feedback_rating IS NOT NULL
          AND CASE WHEN s.w = 0 THEN b.bin = 1
                   WHEN b.bin = 10 THEN r.feedback_rating >= s.lo + (b.bin - 1) * s.w
                   ELSE r.feedback_rating >= s.lo + (b.bin - 1) * s.w AND r.feedback_rating < s.lo + b.bin * s.w END) AS ratings
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) b,
     (SELECT CAST(min(feedback_rating) AS DOUBLE) AS lo, (max(feedback_rating) - min(feedback_rating)) / 10.0 AS w
      FROM support_requests_t WHERE feedback_rating IS NOT NULL) s
