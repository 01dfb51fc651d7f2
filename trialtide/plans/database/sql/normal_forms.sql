-- The normal form of every spelling of a trial number.
SELECT DISTINCT raw_number, trn FROM number_uses
