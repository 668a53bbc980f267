"""Explicit schemas for the input tables. Schema inference is never used."""

OBJECTS_TYPE = "array<struct<class_id int, bbox array<float>>>"

SCHEMAS = {
    "frame_log": "log_offset bigint, topic_partition int, appended_at timestamp, msg_key binary, msg_value binary",
    "frames": f"frame_id bigint, camera_id string, time_text string, image_id string, objects {OBJECTS_TYPE}",
    "detector_boxes": (
        "box_id bigint, camera_id string, frame_time timestamp, class_id int, track_id int, confidence float, "
        "x1 float, y1 float, x2 float, y2 float"
    ),
    "frame_archive": (
        "camera_id string, image_id string, captured_at timestamp, image binary, boxes array<array<double>>"
    ),
    "upload_files": "file_path string, modified_at timestamp, file_bytes binary",
    "cameras": "camera_id string, geometry_file string, homography array<double>",
    "road_geometry": "geometry_file string, json_text string",
    "send_log": "camera_id string, image_id string, sent_at timestamp, send_seconds double",
    "stream_runs": "run_id string, query_id string, started_at timestamp, ended_at timestamp, error_text string",
    "progress_log": (
        "run_id string, batch_id bigint, reported_at timestamp, num_input_rows bigint, input_rate double, "
        "process_rate double, duration_ms map<string, bigint>, start_offset string"
    ),
    "training_logs": "run_id string, created_at timestamp, csv_text string",
}
