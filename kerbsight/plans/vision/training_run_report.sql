-- uses: result_cells
SELECT run_id, metric, number AS final_value, line_no AS total_epochs
FROM result_cells QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id) AND number IS NOT NULL
