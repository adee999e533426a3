WITH {staged}, {gate}
SELECT check_name, subject, "sample" FROM offenders WHERE "sample" IS NOT NULL
