SELECT * FROM {rejected_frames}
