SELECT * FROM inventoryitems WHERE itemid NOT IN (SELECT itemid FROM ({{finalize_candidates}}))
