-- Walks down from the tops, which never enters a circle.
WITH RECURSIVE below AS (
    SELECT emp_no, emp_no AS top_no, 0 AS depth
    FROM employees ANTI JOIN employees AS managers ON employees.manager_no = managers.emp_no
    UNION ALL
    SELECT employees.emp_no, top_no, depth + 1
    FROM below JOIN employees ON employees.manager_no = below.emp_no
)
SELECT emp_no, top_no, depth, top_no IS NULL AS in_circle
FROM employees LEFT JOIN below USING (emp_no)
