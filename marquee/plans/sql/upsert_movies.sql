-- uses: parted_clean
-- with: part = (regexp_extract(source_file, '_([0-9]{8})_', 1) >= '20240701')
SELECT id, title, release_date, budget, revenue FROM parted_clean
QUALIFY row_number() OVER (PARTITION BY id ORDER BY part DESC) = 1
