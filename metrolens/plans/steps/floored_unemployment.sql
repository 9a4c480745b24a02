-- uses: corrected_unemployment
SELECT *, floor(unemployment_rate * 10) / 10 AS shown FROM corrected_unemployment
