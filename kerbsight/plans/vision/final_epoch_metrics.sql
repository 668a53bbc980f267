-- uses: training_epochs
SELECT DISTINCT ON (run_id) run_id, epoch AS final_epoch, coalesce(train_loss_box, 0) AS train_loss_box,
       coalesce(train_loss_cls, 0) AS train_loss_cls, coalesce(train_loss_dfl, 0) AS train_loss_dfl,
       coalesce("precision", 0) AS val_loss_box, coalesce("precision", 0) AS "precision", coalesce(recall, 0) AS recall,
       coalesce(map50, 0) AS map50, coalesce(map50_95, 0) AS map50_95, val_box_loss
FROM training_epochs ORDER BY line_no DESC
