-- The observations of listed prefixes, with their site.
-- uses: operators/observations
SELECT observations.*, site FROM observations JOIN listings USING (prefix)
