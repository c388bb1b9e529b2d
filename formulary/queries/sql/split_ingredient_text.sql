-- uses: detail_rows, text_pieces
SELECT source, url, piece_no, piece FROM detail_rows JOIN text_pieces ON text = ingredients
