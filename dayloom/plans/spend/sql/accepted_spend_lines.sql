-- The lines that a load accepts: as `staged`, as the `stored` struct, and whether they stand.
WITH rounded AS (
    SELECT *, round(amount::VARCHAR::DECIMAL(38, 18), 2) AS rounded_amount
    FROM spend_clean
    WHERE COLUMNS(['transaction_id', 'category_a', 'category_b', 'outlet', 'date']) IS NOT NULL
)
SELECT *,
    {category_a: category_a[1:50], category_b: category_b[1:50], outlet: outlet[1:50],
        description: description,
        amount: (sign(rounded_amount) * least(abs(rounded_amount), 99999.99))::DECIMAL(7, 2),
        date: date, period: period[1:8]} AS stored,
    row_number() OVER (
        PARTITION BY subject_id, transaction_id ORDER BY export_no DESC, row_id DESC) = 1 AS stands
FROM rounded
