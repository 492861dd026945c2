-- Every row of the newest landed grades day.
SELECT * FROM lms_grades WHERE dt = (SELECT max(dt) FROM lms_grades)
