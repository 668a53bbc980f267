-- The newest file of each camera, image id and ending, with the filled lines and the boxes of a label file.
WITH winners AS (
    SELECT split_part(file_path, '/', 2) AS camera_id, split_part(file_path, '/', 3)[:-5] AS image_id,
           file_path[-3:] AS ending, *
    FROM upload_files WHERE regexp_full_match(file_path, '[^/]+/[^/]+/[^/]+\.(png|txt)')
    QUALIFY row_number() OVER (PARTITION BY camera_id, image_id, ending ORDER BY modified_at DESC, file_path DESC) = 1
), worded AS (
    SELECT *, list_filter(
        list_transform(regexp_split_to_array(try(decode(file_bytes)), '\r?\n'),
                       lambda line: regexp_extract_all(line, '[^ \t]+')),
        lambda words: len(words) > 0) AS lines
    FROM winners
)
SELECT *, list_filter(lines, lambda words: len(words) = 5 AND list_bool_and(list_transform(words, lambda word:
    regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND coalesce(isfinite(try_cast(word AS DOUBLE)), false)
)))::DOUBLE[][] AS boxes
FROM worded
