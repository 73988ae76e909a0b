-- uses: tallies
SELECT *, correct / nullif(n, 0) AS accuracy,
       printf('%.2f%%', round_even(correct * 10000 / nullif(n, 0), 0) / 100) AS accuracy_text
FROM tallies
