SELECT
    '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$' AS padding,
    '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$' AS white_space
