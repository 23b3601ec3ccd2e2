-- Each history cell cut at its tags: the tag before a piece, and the piece and the tag's address
-- with entities decoded. Of the named entities, only the common ones are known here.
WITH cells AS (
    SELECT history_id, subject_id, unnest(found) AS cell,
        unnest(range(1, len(found) + 1))::INT AS cell_no
    FROM (SELECT *, regexp_extract_all(html_text,
        '(?s)<div class="content-cell mdl-cell mdl-cell--6-col mdl-typography--body-1">(.*?)</div>',
        1) AS found FROM video_history)
), tokens AS (
    SELECT history_id, subject_id, cell_no, unnest(found) AS token,
        unnest(range(len(found))) AS place
    FROM (SELECT *, regexp_extract_all('<>' || cell, '<[^>]*>[^<]*') AS found FROM cells)
), decoded AS (
    SELECT *, list_transform(
        [regexp_extract(token, '^<a href="([^"]*)"', 1), regexp_replace(token, '^<[^>]*>', '')],
        lambda written: array_to_string(list_transform(
            regexp_extract_all(written, '&#?\w+;|&|[^&]+'),
            lambda part: CASE
                WHEN part LIKE '&#x%' THEN chr(('0' || part[3:-2])::INT)
                WHEN part LIKE '&#%' THEN chr(part[3:-2]::INT)
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                    '&nbsp;': chr(160), '&eacute;': chr(233)}[part], part) END), '')) AS parts
    FROM tokens
)
SELECT history_id, subject_id, cell_no, place, nullif(parts[1], '') AS url,
    coalesce(parts[2], '') AS piece,
    regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed
FROM decoded
