SELECT *
FROM emsc_listing
WHERE contains(region, 'JAPAN')
