SELECT file_path,
       nullif(record[list_position(header, 'review_id')], '') AS review_id,
       nullif(record[list_position(header, 'order_id')], '') AS order_id,
       nullif(record[list_position(header, 'review_score')], '') AS review_score,
       nullif(record[list_position(header, 'review_comment_title')], '') AS review_comment_title,
       nullif(record[list_position(header, 'review_comment_message')], '')
           AS review_comment_message,
       nullif(record[list_position(header, 'review_creation_date')], '') AS review_creation_date,
       nullif(record[list_position(header, 'review_answer_timestamp')], '')
           AS review_answer_timestamp
FROM (SELECT file_path, header, unnest(data) AS record
      FROM parsed_files WHERE table_name = 'shop_order_reviews')
