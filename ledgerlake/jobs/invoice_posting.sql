WITH i AS (
  SELECT DISTINCT * EXCLUDE (_file) REPLACE (CASE WHEN starts_with(so_chung_tu, chr(65279)) THEN substr(so_chung_tu, 2)
    ELSE so_chung_tu END AS so_chung_tu) FROM invoice_csv),
n AS (
  SELECT ma_cty, so_chung_tu, loai_chung_tu, ma_tai_khoan_no AS dr, ma_tai_khoan_co AS cr,
    TRY_CAST(so_tien AS DECIMAL(18,2)) AS gross, TRY_CAST(thue_gtgt AS DECIMAL(18,2)) AS tax, TRY_CAST(ty_gia AS DECIMAL(18,5)) AS fx,
    CASE WHEN regexp_full_match(ngay_hach_toan, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ngay_hach_toan, '%d/%m/%Y') AS DATE) END AS posting_date,
    count(*) OVER (PARTITION BY ma_cty, so_chung_tu) AS uses
  FROM i),
p AS (
  SELECT *, CAST(round(CAST(gross AS DECIMAL(19,2)) * fx, 2) AS DECIMAL(38,2)) AS gross_vnd,
    CAST(round(CAST(tax AS DECIMAL(19,2)) * fx, 2) AS DECIMAL(38,2)) AS tax_vnd
  FROM n WHERE ma_cty IS NOT NULL AND so_chung_tu IS NOT NULL AND dr IS NOT NULL AND cr IS NOT NULL AND posting_date IS NOT NULL
    AND gross > 0 AND tax BETWEEN 0 AND gross AND fx > 0 AND uses = 1),
l AS (
  SELECT ma_cty, so_chung_tu, 1 AS line_item, posting_date, dr AS account_id, 'D' AS debit_credit, gross AS amount, gross_vnd AS amount_vnd
    FROM p WHERE loai_chung_tu = 'BAN_HANG'
  UNION ALL SELECT ma_cty, so_chung_tu, 2, posting_date, cr, 'C', gross - tax, gross_vnd - tax_vnd FROM p WHERE loai_chung_tu = 'BAN_HANG'
  UNION ALL SELECT ma_cty, so_chung_tu, 3, posting_date, '33311', 'C', tax, tax_vnd FROM p WHERE loai_chung_tu = 'BAN_HANG'
  UNION ALL SELECT ma_cty, so_chung_tu, 1, posting_date, dr, 'D', gross - tax, gross_vnd - tax_vnd FROM p WHERE loai_chung_tu = 'MUA_HANG'
  UNION ALL SELECT ma_cty, so_chung_tu, 2, posting_date, '13311', 'D', tax, tax_vnd FROM p WHERE loai_chung_tu = 'MUA_HANG'
  UNION ALL SELECT ma_cty, so_chung_tu, 3, posting_date, cr, 'C', gross, gross_vnd FROM p WHERE loai_chung_tu = 'MUA_HANG')
SELECT ma_cty AS company_code, so_chung_tu AS doc_number, line_item, posting_date, account_id, debit_credit, amount, amount_vnd
FROM l WHERE amount <> 0
