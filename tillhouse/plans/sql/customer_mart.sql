-- The current customer versions after one run, without surrogate keys.
-- uses: validate_customers
SELECT * EXCLUDE (_load_timestamp), TIMESTAMP '2025-01-01' AS effective_start, NULL::TIMESTAMP AS effective_end,
    true AS is_current
FROM validate_customers
