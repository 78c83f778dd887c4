SELECT r.state, r.date, r.reporting,
       (SELECT count(DISTINCT k.fips) FROM county_reports k WHERE k.state IS NOT DISTINCT FROM r.state AND k.date <= r.date) AS known,
       r.reporting / (SELECT count(DISTINCT k.fips) FROM county_reports k WHERE k.state IS NOT DISTINCT FROM r.state AND k.date <= r.date) AS share
FROM (SELECT state, date, count(DISTINCT fips) AS reporting FROM county_reports GROUP BY ALL) r
