"""DuckDB SQL for the results of the ingestion jobs."""

# Each log's CSV header and one type code per field: l = long, i = int, d = double, t = text.
_CSV_LAYOUTS = """
    VALUES
        ('activity', 'acc_id,day,char_id,server,playtime,party_exp,kills,game_money_change,fishing', 'liltddidd'),
        ('payment', 'acc_id,day,amount_spent', 'lid'),
        ('trade', 'source_acc_id,target_acc_id,day,time,type,server,source_char_id,target_char_id,item_type,'
            || 'item_amount,item_price', 'llitttlltdd'),
        ('combat', 'acc_id,day,char_id,server,class,level,duels,damage', 'liltttid'),
        ('pledge', 'acc_id,day,char_id,server,pledge_id,members_online,guild_points,combat_play_time,'
            || 'non_combat_play_time', 'liltliddd')"""

_LINES = rf"""
    WITH files AS (
        SELECT split || '_' || log_name || '.csv' AS file_name, *
        FROM (VALUES ('train'), ('test1'), ('test2')) AS splits(split), ({_CSV_LAYOUTS}) AS logs(log_name, header, kinds)
    ), lines AS (
        SELECT *, [
            CASE WHEN field LIKE '"%",' THEN replace(field[2:-3], '""', '"') ELSE left(field, -1) END
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*")+,|[^,]*,')
        ] AS fields
        FROM log_lines LEFT JOIN files USING (file_name)
    ), cells AS (
        SELECT line_id, unnest(fields) AS text, unnest(string_split(kinds, '')) AS kind FROM lines
    ), malformed AS (
        SELECT line_id FROM cells WHERE text <> '' AND NOT CASE kind
            WHEN 'l' THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'i' THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL
            WHEN 'd' THEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
            ELSE true END
    )
    SELECT *, CASE
        WHEN log_name IS NULL THEN 'bad_file'
        WHEN coalesce(line_text, '') = '' THEN 'blank'
        WHEN line_text = header THEN 'header'
        WHEN len(fields) <> length(kinds) THEN 'field_count'
        WHEN line_id IN (FROM malformed) THEN 'bad_number'
        WHEN if(log_name = 'trade', fields[3] = '', fields[1] = '' OR fields[2] = '') THEN 'missing_key'
        ELSE 'ok' END AS status
    FROM lines"""

LINE_STATUSES = f"""
    SELECT line_id, split, log_name, status,
        if(status = 'ok', try_cast(fields[1] AS BIGINT), NULL) AS acc_id,
        if(status = 'ok', try_cast(fields[if(log_name = 'trade', 3, 2)] AS INTEGER), NULL) AS day
    FROM ({_LINES})"""

_ACCEPTED = f"SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM ({_LINES}) WHERE status = 'ok'"

DELIVERED_TRADES = f"""
    SELECT line_id, split, f[1]::BIGINT AS source_acc_id, f[2]::BIGINT AS target_acc_id, f[3]::INTEGER AS day,
        f[4] AS time, f[5] AS type, f[6] AS server, f[7]::BIGINT AS source_char_id, f[8]::BIGINT AS target_char_id,
        f[9] AS item_type, f[10]::DOUBLE AS item_amount, f[11]::DOUBLE AS item_price
    FROM ({_ACCEPTED}) WHERE log_name = 'trade'"""

DELIVERED_PAYMENTS = f"""
    SELECT split, f[1]::BIGINT AS acc_id, f[2]::INTEGER AS day, f[3]::DOUBLE AS amount_spent
    FROM ({_ACCEPTED}) WHERE log_name = 'payment'"""
