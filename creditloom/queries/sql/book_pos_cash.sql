WITH
-- include pos_cash_book
SELECT * FROM pos_cash_book
