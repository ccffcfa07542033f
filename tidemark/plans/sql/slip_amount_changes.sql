WITH per_batch AS (
  SELECT * FROM (
    SELECT bank, product, packed_account, slip_number, seq_no, batch, amount,
           row_number() OVER (
             PARTITION BY bank, product, packed_account, slip_number, seq_no, batch
             ORDER BY amount DESC NULLS LAST, slip_id DESC) AS rn
    FROM issued_slips) t WHERE rn = 1
),
w AS (
  SELECT bank, product, packed_account, slip_number, seq_no, batch,
         lag(batch) OVER k AS previous_batch, lag(amount) OVER k AS old_amount, amount AS new_amount
  FROM per_batch
  WINDOW k AS (PARTITION BY bank, product, packed_account, slip_number, seq_no ORDER BY batch)
)
SELECT * FROM w WHERE previous_batch IS NOT NULL AND old_amount IS DISTINCT FROM new_amount
