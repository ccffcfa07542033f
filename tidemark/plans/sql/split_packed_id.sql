SELECT packed_account, CASE WHEN length(CAST(packed_account AS VARCHAR)) > 7 THEN TRY_CAST(
  left(CAST(packed_account AS VARCHAR), length(CAST(packed_account AS VARCHAR)) - 7) AS INTEGER) END AS branch, TRY_CAST(right(CAST(packed_account AS VARCHAR), 7) AS INTEGER) AS account
FROM (SELECT packed_account FROM pending_slips UNION SELECT packed_account FROM qr_details
      UNION SELECT packed_account FROM issued_slips) t
