WITH clean AS ({clean_sales}),
y AS (
    SELECT Age_Group, Year, sum(Order_Quantity) AS units
    FROM clean
    WHERE Year IS NOT NULL AND Age_Group IN (SELECT Age_Group FROM age_bands)
    GROUP BY Age_Group, Year
),
fit AS (
    SELECT
        Age_Group,
        regr_slope(CAST(units AS DOUBLE), CAST(Year AS DOUBLE)) AS Slope,
        regr_intercept(CAST(units AS DOUBLE), CAST(Year AS DOUBLE)) AS Intercept,
        CAST(max(Year) + 1 AS INTEGER) AS Forecast_Year
    FROM y
    GROUP BY Age_Group
)
SELECT Age_Group, Slope, Intercept, Forecast_Year, Intercept + Slope * Forecast_Year AS Forecast_Units
FROM fit
