-- uses: parted_clean
-- with: part = CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE)
SELECT id, title, release_date, budget, revenue, part AS delivery_date FROM parted_clean
QUALIFY row_number() OVER (PARTITION BY id ORDER BY part DESC) = 1
