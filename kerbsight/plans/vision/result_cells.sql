-- Every data line of every result file, once per header name, with the number in that cell or null.
WITH lines AS (
    SELECT run_id, unnest(range(len(filled))) AS line_no, string_split(unnest(filled), ',') AS cells
    FROM (SELECT run_id,
                 list_filter(regexp_split_to_array(csv_text, '\r?\n|\r$'), lambda line: trim(line) != '') AS filled
          FROM training_logs)
), header AS (
    SELECT run_id, trim(name) AS metric, max(place) + 1 AS place
    FROM (SELECT run_id, unnest(cells) AS name, unnest(range(len(cells))) AS place FROM lines WHERE line_no = 0)
    GROUP BY ALL
), named AS (
    SELECT run_id, line_no, metric, trim(cells[place]) AS cell FROM lines JOIN header USING (run_id) WHERE line_no > 0
)
SELECT run_id, line_no::INTEGER AS line_no, metric,
       CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
            THEN cell::DOUBLE END AS number
FROM named
