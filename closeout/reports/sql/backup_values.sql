-- One row per value of each row in the SQL backup, as the text that the typed value would cast to.
WITH statement AS (
    SELECT DISTINCT dumpfile, lineno, regexp_extract(sqltext, '`(\w+)`', 1) AS table_name,
           regexp_extract_all(sqltext, '(?s)\((?:[^''()]|''(?:[^''\\]|\\.)*'')*\)') AS tuples
    FROM backupdump
    WHERE regexp_full_match(
        regexp_replace(sqltext, '(?s)''(?:[^''\\]|\\.)*''', 'NULL', 'g'),
        'INSERT INTO `(purchaseorders|purchaseorderitems|inventoryitems)` VALUES \([^''()]+\)(,\([^''()]+\))*;')
      AND NOT regexp_matches(regexp_replace(sqltext, '(?s)''(?:[^''\\]|\\.)*''', '''', 'g'),
                             '\(,|,,|,\)|[^(,]''|''[^),]')),
tuple AS (
    SELECT dumpfile, lineno, table_name, generate_subscripts(tuples, 1) AS tuple_no,
           regexp_extract_all(unnest(tuples), '(?s)''(?:[^''\\]|\\.)*''|[^''(),]+') AS literals
    FROM statement),
declared AS (SELECT *, count(*) OVER (PARTITION BY table_name) AS width FROM ({{database_columns}})),
cell AS (
    SELECT dumpfile, lineno, tuple_no, table_name, try_cast(literals[1] AS BIGINT) AS row_id,
           column_name, ordinal_position, literals[ordinal_position] AS literal,
           CASE WHEN data_type = 'VARCHAR' AND literal LIKE '''%' THEN coalesce(array_to_string([
                    CASE piece WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\0' THEN chr(0)
                               ELSE regexp_replace(piece, '^\\', '') END
                    FOR piece IN regexp_extract_all(literal[2:-2], '(?s)\\.|[^\\]+')], ''), '')
                WHEN data_type = 'BIGINT' AND regexp_full_match(literal, '-?\d+')
                    THEN try_cast(literal AS BIGINT)::VARCHAR
                WHEN data_type = 'INTEGER' AND regexp_full_match(literal, '-?\d+')
                    THEN try_cast(literal AS INTEGER)::VARCHAR
                WHEN data_type LIKE 'DECIMAL%' AND regexp_full_match(literal, '-?\d+(\.\d{1,4})?')
                    THEN try_cast(literal AS DECIMAL(18, 4))::VARCHAR
           END AS value,
           len(literals) = width AND row_id IS NOT NULL AS is_whole
    FROM tuple JOIN declared USING (table_name)),
fitting AS (
    FROM cell
    QUALIFY bool_and(is_whole AND (value IS NOT NULL OR literal = 'NULL')) OVER (PARTITION BY dumpfile, lineno))
SELECT table_name, row_id, column_name, ordinal_position, value
FROM fitting
QUALIFY rank() OVER (PARTITION BY table_name, row_id ORDER BY dumpfile DESC, lineno DESC, tuple_no DESC) = 1
