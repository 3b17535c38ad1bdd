-- The months from January 2000 to December 2025.
SELECT serial, (2000 + serial // 12)::INT AS year, (serial % 12 + 1)::INT AS month,
       printf('%d%02d', year, month) AS period
FROM range(312) AS months(serial)
