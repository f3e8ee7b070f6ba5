SELECT * FROM debtor_dimension
