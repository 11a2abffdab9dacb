-- include: persons
SELECT *, count(*) OVER (PARTITION BY person_id) AS identifier_count FROM persons
