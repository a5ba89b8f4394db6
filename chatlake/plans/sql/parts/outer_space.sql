('^[' || ${parts/white_space} || ']+|[' || ${parts/white_space} || ']+$')
