SELECT person_id, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week, class FROM census_income
