WITH uploads AS (
    SELECT *, (signup_date, age, country, signup_channel) AS profile
    FROM valid_users
    QUALIFY row_number() OVER (
        PARTITION BY user_id, landed_at
        ORDER BY signup_date DESC, age DESC, country DESC NULLS LAST, signup_channel DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT *
    FROM uploads
    QUALIFY lag(profile) OVER (PARTITION BY user_id ORDER BY landed_at) IS DISTINCT FROM profile
)
SELECT user_id, (row_number() OVER in_order)::INTEGER AS version_no, signup_date, country, age, signup_channel,
       landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY landed_at)
