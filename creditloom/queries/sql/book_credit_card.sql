WITH
-- include credit_card_book
SELECT * FROM credit_card_book
