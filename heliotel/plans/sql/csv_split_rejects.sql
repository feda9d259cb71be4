SELECT file_id, line_no, source_id, line, reasons FROM {csv_lines_checked} WHERE len(reasons) > 0
