-- The fetch attempts, copies counted once, and whether each delivered a page.
SELECT DISTINCT *, coalesce(status = 200 AND html != '', false) AS delivered FROM page_fetches
