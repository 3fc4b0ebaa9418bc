SELECT * FROM ${named_plays} WHERE listen_duration_sec >= 0
