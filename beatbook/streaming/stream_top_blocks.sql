SELECT row_number() OVER (ORDER BY total DESC, block NULLS LAST) AS rank, block, total
FROM (${running_block_counts})
QUALIFY rank <= 15
