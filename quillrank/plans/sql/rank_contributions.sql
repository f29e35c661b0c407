SELECT receiver, sender, amount, amount / sum(amount) OVER (PARTITION BY receiver) AS share
FROM (
    SELECT dst AS receiver, src AS sender, rank * share AS amount
    FROM rounds JOIN edges ON node = src
    WHERE round_no = 99
)
