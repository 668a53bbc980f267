-- uses: result_cells
SELECT run_id, line_no, try_cast(if(cell['epoch'] = floor(cell['epoch']), cell['epoch'], NULL) AS INTEGER) AS epoch,
       cell['train/box_loss'] AS train_loss_box, cell['train/cls_loss'] AS train_loss_cls,
       cell['train/dfl_loss'] AS train_loss_dfl,
       cell['metrics/precision(B)'] AS "precision", cell['metrics/recall(B)'] AS recall,
       cell['metrics/mAP50(B)'] AS map50,
       cell['metrics/mAP50-95(B)'] AS map50_95, cell['val/box_loss'] AS val_box_loss
FROM (SELECT run_id, line_no, map_from_entries(list((metric, number))) AS cell FROM result_cells GROUP BY ALL)
