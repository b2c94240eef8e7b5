SELECT respondent_id, EDUCATION, EXPERIENCE, AGE, RACE, OCCUPATION, SECTOR, MARR, "UNION", SEX, SOUTH,
       WAGE, log10(WAGE) AS log10_wage
FROM ok
