WITH slips AS (
  SELECT bank, product, packed_account, slip_number, seq_no, max(registered) AS registered FROM pending_slips GROUP BY bank, product, packed_account, slip_number, seq_no
),
codes AS (
  SELECT * FROM (
    SELECT bank, product, packed_account, slip_number, seq_no, issued, qr_code, row_number() OVER (
      PARTITION BY bank, product, packed_account, slip_number, seq_no ORDER BY batch DESC, issued DESC, qr_code DESC NULLS LAST) AS rn
    FROM qr_details) t WHERE rn = 1
),
enriched AS (
  SELECT CAST(s.bank AS VARCHAR) || '-' || CAST(s.product AS VARCHAR) || '-' ||
         CAST(s.packed_account AS VARCHAR) || '-' || CAST(s.slip_number AS VARCHAR) || '-' ||
         strftime(s.registered, '%Y-%m-%d') AS slip_id,
         s.bank, s.product, s.packed_account, s.slip_number, s.seq_no, s.registered,
         c.issued, c.qr_code, (c.qr_code IS NOT NULL AND c.qr_code <> '') AS has_qr
  FROM slips s LEFT JOIN codes c USING (bank, product, packed_account, slip_number, seq_no)
)
SELECT registered, count(*) AS pending, count(*) FILTER (WHERE has_qr) AS with_qr, count(*) FILTER (WHERE has_qr) / count(*) AS coverage FROM enriched GROUP BY registered
