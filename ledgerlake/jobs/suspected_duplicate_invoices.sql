WITH u AS (
  SELECT DISTINCT ma_cty, ma_kh_ncc, TRY_CAST(so_tien AS DECIMAL(18,2)) AS so_tien, so_chung_tu,
    CAST(try_strptime(ngay_chung_tu, '%d/%m/%Y') AS DATE) AS d
  FROM (SELECT DISTINCT * FROM invoice_csv))
SELECT a.ma_cty, a.ma_kh_ncc, a.so_tien, a.so_chung_tu AS so_chung_tu_a, b.so_chung_tu AS so_chung_tu_b,
  CAST(min(abs(a.d - b.d)) AS INTEGER) AS days_apart
FROM u a JOIN u b ON a.ma_cty = b.ma_cty AND a.ma_kh_ncc = b.ma_kh_ncc AND a.so_tien = b.so_tien
  AND a.so_chung_tu < b.so_chung_tu AND abs(a.d - b.d) <= $max_days
WHERE a.ma_kh_ncc IS NOT NULL AND a.so_tien IS NOT NULL AND a.d IS NOT NULL AND b.d IS NOT NULL
GROUP BY ALL
