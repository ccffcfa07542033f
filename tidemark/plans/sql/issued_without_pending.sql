SELECT bank, product, packed_account, slip_number, seq_no, count(*) AS issued_rows, min(batch) AS first_batch,
       max(batch) AS last_batch, max(registered) AS registered
FROM issued_slips q
WHERE NOT EXISTS (SELECT 1 FROM pending_slips p WHERE p.bank = q.bank AND p.product = q.product
  AND p.packed_account = q.packed_account AND p.slip_number = q.slip_number AND p.seq_no = q.seq_no)
GROUP BY bank, product, packed_account, slip_number, seq_no
