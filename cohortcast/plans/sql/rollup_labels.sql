WITH {fitting}
SELECT user_id, country, age_group, gender FROM june_members
