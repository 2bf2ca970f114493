-- A pattern for outer Unicode white space.
SELECT '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS outer_space
