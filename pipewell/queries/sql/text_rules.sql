-- The number and date shapes, and the spellings of a missing value.
SELECT
    '^[ \t\n\r\f\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\r\f\v]*$' AS number,
    '[0-9]+(\.[0-9]+)?' AS unsigned_number,
    '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}' AS mdy,
    '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}' AS dmy,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}' AS iso,
    ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan',
     '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing
