WITH steps AS (
    SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
    FROM (SELECT DISTINCT extracted_at FROM customers)
),
cells AS (
    FROM (
        SELECT customerid, extracted_at, COLUMNS(* EXCLUDE (customerid, extracted_at))::VARCHAR
        FROM customers
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (customerid, extracted_at)))
),
carried AS (
    SELECT customerid, next_at AS extracted_at, column_name, cell
    FROM cells JOIN steps USING (extracted_at) WHERE next_at IS NOT NULL
),
counts AS (
    SELECT extracted_at, column_name,
           count(*) FILTER (a.customerid = b.customerid AND a.cell IS DISTINCT FROM b.cell) AS edited,
           count(*) FILTER (a.customerid IS DISTINCT FROM b.customerid) AS came_or_went
    FROM cells a FULL JOIN carried b USING (customerid, extracted_at, column_name)
    GROUP BY extracted_at, column_name
    QUALIFY sum(edited + came_or_went) OVER (PARTITION BY extracted_at) > 0
)
SELECT dense_rank() OVER (ORDER BY extracted_at) AS _snapshot_id, extracted_at AS _loaded_at,
       column_name, edited
FROM counts
