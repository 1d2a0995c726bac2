SELECT _file,
  CASE WHEN starts_with(so_chung_tu, chr(65279)) THEN substr(so_chung_tu, 2) ELSE so_chung_tu END AS so_chung_tu,
  ngay_chung_tu, ngay_hach_toan, dien_giai, ma_kh_ncc, ma_tai_khoan_no, ma_tai_khoan_co,
  TRY_CAST(so_tien AS DECIMAL(18,2)) AS so_tien, TRY_CAST(thue_gtgt AS DECIMAL(18,2)) AS thue_gtgt, ma_tien_te,
  TRY_CAST(ty_gia AS DECIMAL(18,5)) AS ty_gia, loai_chung_tu, ma_cty, 'MISA_CSV' AS _source,
  'erp.misa_invoices' AS _topic, $now AS _ingested_at
FROM invoice_csv
