SELECT snapshot_at, currency, vnd_per_unit FROM $fx_cross
