SELECT respondent_id, split FROM split
