WITH {{windows}}
SELECT npra_id, window_start, window_end, window_from, window_to FROM windows
