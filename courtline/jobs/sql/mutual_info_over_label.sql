-- uses: label_information
SELECT feature, mutual_info,
       (row_number() OVER (ORDER BY round(mutual_info, 12) DESC, feature))::INT AS feature_rank,
       feature_rank <= 15 AS selected
FROM label_information WHERE split = 'train'
