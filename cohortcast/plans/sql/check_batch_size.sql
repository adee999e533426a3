WITH {staged}, {gate}
SELECT * FROM findings WHERE check_name = 'batch_size'
