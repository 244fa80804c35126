-- uses: household_interviews
FROM household_interviews
