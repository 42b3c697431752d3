-- uses: label_information, mutual_info_over_label
SELECT feature, mutual_info, mutual_info > 0.3 AS flagged
FROM label_information
WHERE split = 'test' AND feature IN (SELECT feature FROM mutual_info_over_label WHERE selected)
