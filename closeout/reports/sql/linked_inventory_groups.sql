WITH RECURSIVE link AS (SELECT * FROM inventoryitemlinks WHERE itemid IS NOT NULL AND linkeditemid IS NOT NULL),
edge(a, b) AS (SELECT itemid, linkeditemid FROM link UNION SELECT linkeditemid, itemid FROM link),
member(itemid, group_id) USING KEY (itemid) AS (
    SELECT DISTINCT a, a FROM edge
    UNION ALL
    SELECT e.b, min(m.group_id)
    FROM member m JOIN edge e ON e.a = m.itemid JOIN recurring.member known ON known.itemid = e.b
    WHERE m.group_id < known.group_id
    GROUP BY e.b)
SELECT m.*, count(*) OVER same AS group_size, count(*) OVER same - count(i.itemid) OVER same AS missing_members
FROM member m LEFT JOIN inventoryitems i ON i.itemid = m.itemid
WINDOW same AS (PARTITION BY group_id)
