WITH
-- include bureau_balance_book
SELECT * FROM bureau_balance_book
