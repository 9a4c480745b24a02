-- uses: profile_figures
SELECT geo_id, median_household_income, format('${:,}', round_even(median_household_income, 0)::BIGINT) AS shown
FROM profile_figures
