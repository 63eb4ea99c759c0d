SELECT * FROM staged_transactions
WHERE (step > (SELECT mark_value FROM (${integer_marks}) WHERE name = 'step_mark')) IS NOT FALSE
