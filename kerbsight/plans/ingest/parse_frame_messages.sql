-- uses: topic_messages
SELECT topic_partition, log_offset, corrupt, camera_id, time_text AS timestamp, image_id,
       length(image)::INTEGER AS image_chars, len(objects)::INTEGER AS object_count,
       list_count(flatten(list_transform(objects, lambda o: coalesce(o.bbox, []))))::INTEGER AS bbox_numbers
FROM topic_messages
