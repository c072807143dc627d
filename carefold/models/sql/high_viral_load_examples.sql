-- uses: test_days
SELECT * FROM test_days WHERE data_cv >= DATE '2021-10-01'
