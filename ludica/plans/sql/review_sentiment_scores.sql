SELECT user_id, item_id, year_review,
       CASE WHEN ok THEN exp(n_a - m) / (exp(n_a - m) + exp(n_i - m) + exp(n_o - m)) END AS p_negative,
       CASE WHEN ok THEN exp(n_i - m) / (exp(n_a - m) + exp(n_i - m) + exp(n_o - m)) END AS p_neutral,
       CASE WHEN ok THEN exp(n_o - m) / (exp(n_a - m) + exp(n_i - m) + exp(n_o - m)) END AS p_positive
FROM (SELECT *, greatest(n_a, n_i, n_o) AS m, NOT (t IS NULL OR t = '' OR t = 'BOOM') AS ok
      FROM letter_counts)
